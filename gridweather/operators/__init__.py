"""DataFrame -> DataFrame operators: landing resolution, decoding, rollups, joins, audits."""
