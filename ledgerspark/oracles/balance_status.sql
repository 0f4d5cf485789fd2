-- balance_status: reference result stated in DuckDB SQL.
SELECT * FROM bp_status
