"""DataFrame operators: change capture, conforming, dedup, merges, quality,
star modelling, reports, governance and approximate statistics."""
