"""Price, supply and ad lifecycle metrics computed from the listing store."""
