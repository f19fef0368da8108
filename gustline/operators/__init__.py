"""DataFrame -> DataFrame operators of the bronze, silver, gold, warehouse and report layers."""
