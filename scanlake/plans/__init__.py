"""Jobs of ``(spark, folder)``: read the landing tables from ``folder`` and
return the result as a DataFrame. Jobs that keep state write their tables
into a fresh store folder under the session's shared checkpoint folder."""
