"""Small models trained on Spark, as cheap replacements for hosted ones."""
