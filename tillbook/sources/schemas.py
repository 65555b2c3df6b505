"""Schemas of the input tables."""

# Maps the export's 15 string columns to their CSV headers.
EXPORT_HEADINGS = {
    "external_id": "External ID",
    "pos_name": "Point of Sale Name",
    "order_date": "Order Date",
    "status": "Status",
    "order_total": "Total",
    "customer": "Customer/Name",
    "salesperson": "Salesperson/Name",
    "journal": "Payments/Journal/Journal Name",
    "product_name": "Order Lines/Product/Name",
    "product_category": "Order Lines/Product/Product Category",
    "unit_price": "Order Lines/Unit Price",
    "quantity": "Order Lines/Quantity",
    "discount_pct": "Order Lines/Discount (%)",
    "discount_fixed": "Order Lines/Discount Fixed",
    "subtotal": "Order Lines/Subtotal",
}
EXPORT_COLUMNS = tuple(EXPORT_HEADINGS)

# Strings that spreadsheets and data tools use for missing values in CSV files.
NULL_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

EXPORT_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} string" for name in EXPORT_COLUMNS
)
UPLOAD_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, file_name string,"
    " month_select string, year_select string, csv_text string"
)
PAYMENT_SCHEMA = (
    "payment_id bigint, external_id string, pos_name string, journal string,"
    " amount decimal(15,3), paid_at timestamp_ntz, received_at timestamp_ntz"
)
TARGET_SCHEMA = (
    "target_id bigint, branch string, target_month string, target_year string,"
    " channel string, target_text string, entered_at timestamp_ntz"
)
TILL_SCHEMA = "till_id bigint, pos_name string, shop_name string, district string"
CATEGORY_SCHEMA = "category_id bigint, parent_id bigint, category_name string"
PRICE_SCHEMA = (
    "price_id bigint, product_name string, valid_from date, list_price decimal(15,3)"
)
TEMPLATE_SCHEMA = "part_id bigint, part_name string, xml_text string"
