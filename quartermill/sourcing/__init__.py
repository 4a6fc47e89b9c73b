"""Fetch log processing: discover files in listings, land downloads and detect schema drift."""
