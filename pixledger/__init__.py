"""A Spark warehouse for large photo and video libraries.

It syncs a catalog with file listings, enriches files with hashes, EXIF tags, previews and captions, and
reports on library contents.
"""

__version__ = "0.1.0"
