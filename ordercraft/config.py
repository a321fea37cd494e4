"""Labels, aliases and tokens shared by every job.

The status and default-name labels are data values that reports group on;
they are kept here as overridable defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Delivery status labels and the fill-in names for missing lookups (French
# labels as the dashboard shows them; é is U+00E9).
DELIVERED = "Livré"
UNDELIVERED = "Non Livré"
UNKNOWN_CUSTOMER = "Client Inconnu"
UNASSIGNED_EMPLOYEE = "Non Assigné"

# Source tags of the two order feeds and their precedence (lower wins).
SOURCE_DB = "db"
SOURCE_SHEET = "sheet"
SOURCE_PRIORITY = {SOURCE_DB: 0, SOURCE_SHEET: 1}

# Cell texts that mean "no value" in keys and workbook cells.
NULL_TOKENS = ("N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Workbook header spellings and the canonical column each one fills.
HEADER_ALIASES = {
    "Order ID": "order_id",
    "OrderID": "order_id",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Customer": "customer_id",
    "Employee ID": "employee_id",
    "EmployeeID": "employee_id",
    "Employee": "employee_id",
    "Order Date": "order_date",
    "OrderDate": "order_date",
    "Shipped Date": "shipped_date",
    "ShippedDate": "shipped_date",
    "Ship Name": "ship_name",
}

# When a workbook carries two headers for one column, the "... ID" spelling
# is used; these short spellings only fill in when no ID spelling exists.
SECONDARY_HEADERS = ("Customer", "Employee")

# Canonical workbook columns, in output order, and the ones a file must have.
SHEET_COLUMNS = ("order_id", "customer_id", "employee_id", "order_date", "shipped_date", "ship_name")
REQUIRED_SHEET_COLUMNS = ("order_id", "customer_id")


@dataclass(frozen=True)
class Labels:
    """Display labels used by cleaning and the reports."""

    delivered: str = DELIVERED
    undelivered: str = UNDELIVERED
    unknown_customer: str = UNKNOWN_CUSTOMER
    unassigned_employee: str = UNASSIGNED_EMPLOYEE


DEFAULT_LABELS = Labels()
