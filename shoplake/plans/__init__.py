"""Jobs of ``(spark, location)``: read a folder of landed tables and return a result DataFrame."""
