"""Machine learning models trained on the marts. Training and scoring both run on Spark, without sampling."""
