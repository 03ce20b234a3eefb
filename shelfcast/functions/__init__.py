"""Column expressions shared by the operators."""

from shelfcast.functions.text import (
    camel_case_label,
    category_name,
    clean_barcode,
    clean_identifier,
    clean_sku,
    norm_category,
    plain_key,
    repair_number,
    sku_key,
)

__all__ = [
    "camel_case_label",
    "category_name",
    "clean_barcode",
    "clean_identifier",
    "clean_sku",
    "norm_category",
    "plain_key",
    "repair_number",
    "sku_key",
]
