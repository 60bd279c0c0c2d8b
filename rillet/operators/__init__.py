"""DataFrame → DataFrame jobs; each works on a table and on a micro-batch."""
