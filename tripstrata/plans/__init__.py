"""Jobs that write the warehouse: raw files to silver tables, and silver tables to marts."""
