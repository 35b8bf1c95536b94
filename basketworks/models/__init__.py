"""Statistical models of returns and membership. Spark distributes the rows; NumPy does the arithmetic in each task."""
