-- provides: listing
FROM ledger_inventory
