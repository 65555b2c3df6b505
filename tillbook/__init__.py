"""Tillbook: sales reporting, audits and analyses of point-of-sale order exports, on Spark."""

from tillbook.rules import DEFAULT_RULES, SalesRules

__all__ = ["DEFAULT_RULES", "SalesRules"]
