"""The end-to-end pipeline, from CSV extracts to reports, as one restartable job."""
