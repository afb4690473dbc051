"""Definitions of the star schema, its reports and the views that publish them."""
