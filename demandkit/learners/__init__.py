"""Per-series models implemented as Arrow UDFs. Each Spark task fits a batch of series."""
