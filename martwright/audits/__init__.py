"""Data quality checks that detect and quantify source issues and their impact on the marts."""
