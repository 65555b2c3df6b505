"""File access and scratch storage on any Hadoop-compatible file system."""
