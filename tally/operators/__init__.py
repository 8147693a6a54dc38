"""DataFrame operators. Each takes column names, so it works on any table as well
as on the raw file layouts the readers produce."""
