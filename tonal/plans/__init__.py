"""Jobs over a folder of delivered tables, their reference SQL, and the table store."""
