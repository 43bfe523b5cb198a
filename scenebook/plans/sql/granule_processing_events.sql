-- uses: reported_listing, inventory_fields
SELECT * EXCLUDE (dt) FROM inventory_fields WHERE dt = (SELECT max(dt) FROM ledger_inventory)
