"""Table schemas, readers and text scans."""
