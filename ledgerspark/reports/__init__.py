"""Reports on the mart and control tables, computed for all tenants at once.

To report on one tenant, pass that tenant's rows: ``warehouse.read(table, tenant=...)``.
"""
