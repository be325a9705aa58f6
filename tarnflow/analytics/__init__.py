"""Reports, audits and models over decoded topics and stored tables."""
