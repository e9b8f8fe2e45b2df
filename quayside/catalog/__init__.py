"""Table definitions. All schemas are declared here and never inferred."""

from quayside.catalog import audit, facts
from quayside.catalog.dimensions import (
    APPROVED_SUPPLIERS,
    DIMENSIONS,
    PRODUCT_COMPONENTS,
)
from quayside.catalog.marts import MARTS
from quayside.catalog.staging import STAGING

# The core data model. All other tables are created on first write.
CORE_TABLES = (*DIMENSIONS, *facts.FACTS, *STAGING, *MARTS)

_REBUILT_TABLES = (
    *DIMENSIONS,
    *MARTS,
    facts.FACT_ORDERS,
    facts.FACT_INVENTORY_SNAPSHOTS,
)

TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        APPROVED_SUPPLIERS,
        PRODUCT_COMPONENTS,
        facts.ROUTED_EVENTS,
        facts.LIVE_ORDERS,
        facts.LIVE_WAITING_INVOICES,
        facts.LIVE_DAILY_DEMAND,
        facts.LIVE_STOCK_LEVELS,
        facts.LIVE_LOAD_TRANSIT,
        audit.EVENT_ORIGINS,
        audit.SKIPPED_LINES,
        audit.QUARANTINE_FINAL,
        audit.QUARANTINE_WAITING,
        audit.MART_CHANGES,
        *map(audit.rejects_of, _REBUILT_TABLES),
    )
}
