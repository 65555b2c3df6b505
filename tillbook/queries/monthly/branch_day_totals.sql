-- uses: export_source, branch_days
SELECT branch, date, coalesce(COLUMNS('_p$|_g$|_app$'), 0)::DOUBLE FROM branch_days
