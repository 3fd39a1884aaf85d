"""Graph algorithms implemented as DataFrame joins and aggregations. No extra JARs are required."""
