"""Sources: warehouse and configuration tables read with declared schemas."""
