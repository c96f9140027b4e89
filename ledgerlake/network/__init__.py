"""Graph analytics on customer transfers and groups of related customers."""
