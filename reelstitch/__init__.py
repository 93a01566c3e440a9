"""Clean, reconcile and analyse film data from scraped pages, a metadata export and ratings."""

__version__ = "0.1.0"
