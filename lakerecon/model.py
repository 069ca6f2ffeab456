"""Key columns, sync modes and change actions shared by all jobs."""

# Key columns.
TABLE_KEY = ["schema_name", "table_name"]
TAG_KEY = [*TABLE_KEY, "tag_key"]
TOPIC_KEY = ["cluster_id", "topic_name"]
SNAPSHOT_KEY = ["cluster_id", "snapshot_id"]
PAGE_KEY = [*SNAPSHOT_KEY, "page_no"]
ENTRY_KEY = [*PAGE_KEY, "pos"]
OBJECT_KEY = ["bucket_uri", "object_key"]

# Sort order of entries within a snapshot. Deduplication keeps the last entry for each name.
LISTING_ORDER = ["page_no", "pos"]

# Sync modes, which determine the source of a scope's schema.
TABLES_MODE = "tables"
TABLES_AND_TAGS_MODE = "tables_and_tags"
TAGS_MODE = "tags"
INVENTORY_MODE = "inventory"
STORAGE_MODE = "storage"

LISTING_MODES = [TABLES_MODE, TABLES_AND_TAGS_MODE]
TAGGING_MODES = [TABLES_AND_TAGS_MODE, TAGS_MODE]
SERVICE_MODES = [TABLES_MODE, TABLES_AND_TAGS_MODE, TAGS_MODE]
ALL_MODES = [*SERVICE_MODES, INVENTORY_MODE, STORAGE_MODE]

# Change actions for both tables and tags.
ADD = "add"
UPDATE = "update"
UNCHANGED = "unchanged"
# Tables only.
REMOVE = "remove"
# Tags only.
UNSET = "unset"
ADOPT = "adopt"
PRESERVE = "preserve"
FORGET = "forget"

DELTA = "DELTA"
ICEBERG = "ICEBERG"
EXTERNAL = "EXTERNAL"
RUNNING = "RUNNING"

# Catalogs track a Delta table's log automatically, whereas an Iceberg registration goes stale.
SUPPORTED_FORMATS = (DELTA,)

# Target catalog for exported statements, unless overridden by the job.
DEFAULT_CATALOG = "lake"
