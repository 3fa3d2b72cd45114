"""Business codes and calendar constants shared by all jobs."""

from datetime import date

# Company codes are strings because leading zeros are significant.
BANK_COMPANY_CODES = ("000", "1000")
SUPERMARKET_COMPANY_CODE = "010"
DEPARTMENT_STORE_COMPANY_CODE = "011"
PHARMACY_COMPANY_CODES = ("025", "048")
CARD_TERMINAL_COMPANY_CODE = "086"

# Maps each retail company to its business group: supermarkets, department stores, home improvement or pharmacies.
COMPANY_GROUPS = {"010": "sup", "011": "dep", "024": "hom", "025": "pha", "048": "pha"}
RETAIL_COMPANY_CODES = tuple(COMPANY_GROUPS)
RETAIL_GROUPS = tuple(dict.fromkeys(COMPANY_GROUPS.values()))

# Companies that send ticket lines but do not belong to any business group.
MINOR_COMPANY_CODES = ("015",)

OWN_BANK = "ZELMORA"

# Capital regions; all other regions count as provinces.
CAPITAL_REGIONS = ("CAPITAL", "PUERTO")

# Source values for online sales, sales and returns, which vary by company.
DIGITAL_CHANNELS = ("ONLINE", "NO PRESENCIAL", "VENTA EC -ONLINE")
SALE_TYPES = ("VENTA", "VENTAS")
RETURN_TYPES = ("DEVOLUCION", "NOTA DE CREDITO", "NOTA DE CRÉDITO")

# Payment tender types.
CARD_TENDER = "CREDIT/DEBIT CARD"
TENDER_TYPES = {CARD_TENDER: "card", "CASH": "cash", "WALLET": "wallet"}
OTHER_TENDER = "other"

# Display labels used in reports.
DIGITAL = "DIGITAL"
IN_STORE = "PRESENCIAL"
OMNICHANNEL = "OMNICANAL"
UNDEFINED = "NO DEFINIDO"

# Lookback windows for customer attributes, in calendar months.
LOOKBACK_MONTHS = (1, 3, 6, 9, 12)

# Default dates. Jobs take them as arguments and never read the system clock, so reruns are reproducible.
FIRST_MONTH = date(2024, 1, 1)
REPORT_MONTH = date(2026, 2, 1)
RUN_DATE = date(2026, 3, 15)
TRAIN_DATE = date(2025, 11, 30)

# Lender and insurer data lags store data by one month.
CONTRACT_LAG_MONTHS = 1
