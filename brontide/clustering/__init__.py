"""K-means and silhouette scoring of flash positions, for one model or thousands at once.

MLlib fits one model per series of Spark jobs, has no restarts, and scores silhouettes by squared
distance. Here all groups, values of k and restarts share each pass over the points.
"""
