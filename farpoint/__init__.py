"""farpoint: cluster network-connection records on Spark and flag the ones that do not fit.

The library turns connection records into feature vectors, fits k-means, bisecting
k-means or Gaussian mixture models with Spark MLlib, profiles every cluster by the
distances of its training rows to the centre, and flags new rows that lie farther out
than any training row of their cluster.  Everything is DataFrame in, DataFrame out;
only model-sized tables (centres, profiles, vocabularies) ever reach the driver.
"""

__version__ = "0.1.0"
