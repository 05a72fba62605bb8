"""Master data: lookup tables that map ids to labels, and the changes applied to them."""
