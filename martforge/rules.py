"""Business constants shared by every layer."""

# Statuses that make a sale invalid. Compared after lower-casing; 'refunded' and
# 'pending' are deliberately valid sales.
INVALID_STATUSES = ("cancelled", "returned", "cancelado", "devuelto")

# Placeholder values for blank text.
UNKNOWN_SEGMENT = "sin segmento"
UNKNOWN_CATEGORY = "sin categoría"
UNKNOWN_STATUS = "desconocido"

# Email imputed for a blank address: prefix + customer id + domain.
IMPUTED_EMAIL_PREFIX = "cliente_"
IMPUTED_EMAIL_DOMAIN = "@sindatos.com"

# Largest discount magnitude in percent that fits decimal(5,2).
MAX_DISCOUNT_PCT = "999.99"

# Text-width rules of the clean tables: (table, column, max characters).
COLUMN_WIDTHS = (
    ("clean_orders", "order_id", 20),
    ("clean_orders", "customer_id", 20),
    ("clean_orders", "first_name", 100),
    ("clean_orders", "last_name", 100),
    ("clean_orders", "email", 150),
    ("clean_orders", "city", 100),
    ("clean_orders", "country", 100),
    ("clean_orders", "segment", 50),
    ("clean_orders", "status", 30),
    ("clean_order_items", "order_item_id", 20),
    ("clean_order_items", "order_id", 20),
    ("clean_order_items", "product_id", 20),
    ("clean_order_items", "product_name", 150),
    ("clean_order_items", "category", 100),
)

# Not-null rules of the clean tables: (table, column).
NOT_NULL_COLUMNS = (
    ("clean_orders", "order_id"),
    ("clean_orders", "order_date"),
    ("clean_order_items", "order_item_id"),
    ("clean_order_items", "order_id"),
)
