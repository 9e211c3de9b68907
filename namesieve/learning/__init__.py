"""Spark MLlib models trained on analyst verdicts, subsequent listings and name lists."""
