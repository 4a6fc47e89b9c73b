"""The medallion pipeline: raw (bronze), validated (silver) and reporting (gold) tables."""
