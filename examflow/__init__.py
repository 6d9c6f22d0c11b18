"""Exam microdata pipeline on Spark: Bronze, Silver and Gold layers as DataFrame jobs."""
