"""Machine learning on the scored place table with Spark MLlib."""
