"""Text features, sentiment classifiers and their evaluation, built on MLlib."""
