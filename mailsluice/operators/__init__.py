"""DataFrame-to-DataFrame transformations. They write nothing except temporary intermediate results."""
