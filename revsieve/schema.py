"""Column names of the review export tables and the landing listing."""

from __future__ import annotations

# Provenance columns added when an export file is loaded.
PROVENANCE_COLUMNS = ["export_file", "file_modified", "row_in_file"]

# The payload columns of an export file, in table order.
PAYLOAD_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
    "source_market",
]

EXPORT_COLUMNS = PROVENANCE_COLUMNS + PAYLOAD_COLUMNS

# The five columns that pack one item per review as a comma-separated list.
PACKED_COLUMNS = ["user_id", "user_name", "review_id", "review_title", "review_content"]

# Columns an export file must carry for the full clean stage, in reporting order.
REQUIRED_COLUMNS = [
    "discount_percentage",
    "rating",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
]

LANDING_COLUMNS = ["file_path", "file_name", "modified_at", "landed_at", "size_bytes", "header_line"]
