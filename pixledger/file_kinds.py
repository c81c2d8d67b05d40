"""Extensions and path markers used to classify files. All comparisons are case-insensitive."""

# Image and video formats. A sync adds only these media types to the catalog.
IMAGE_EXTENSIONS = ("gif", "heic", "jpeg", "jpg", "nef", "png", "rw2")
VIDEO_EXTENSIONS = ("mov", "mp4")
MEDIA_EXTENSIONS = IMAGE_EXTENSIONS + VIDEO_EXTENSIONS

# Extensions expected in the catalog. Includes AVI and BMP, even though a sync does not add them.
EXPECTED_EXTENSIONS = (
    "avi",
    "bmp",
    "gif",
    "heic",
    "jpeg",
    "jpg",
    "mov",
    "mp4",
    "nef",
    "png",
    "rw2",
)

# Files that can belong to a single shot: RAW sensor data, the in-camera JPEG and an editor's sidecar file.
RAW_EXTENSIONS = ("nef", "rw2")
JPEG_EXTENSIONS = ("jpeg", "jpg")
SIDECAR_EXTENSIONS = ("xmp",)

# Path fragments that exclude a file from the catalog.
EDITOR_CACHE_MARKER = "/captureone/"
HIDDEN_PATH_MARKER = "/."
LISTING_FILE = "/tree.csv"
