"""snapcat: build a curated product catalog with Spark and keep it current.

The catalog is cut from a bulk tab-separated product dump, refreshed from a
paged JSON search feed, merged by product barcode and published as versioned,
committed snapshot directories.  Every step is a DataFrame operator over public
Spark APIs, so the same code runs on a laptop and on a large cluster.
"""

from snapcat.spec import CHOCOLATES_FR, CatalogSpec

__all__ = ["CatalogSpec", "CHOCOLATES_FR"]
