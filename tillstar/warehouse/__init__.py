"""The star schema warehouse: catalog tables, six marts and ad hoc SQL over them."""
