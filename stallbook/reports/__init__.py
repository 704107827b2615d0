"""Read-only reports. Each takes a session and an export folder or ``Shop``, and returns all its rows.

Results are not sorted or cut; ``stallbook.plans.listings`` gives each report's first page.
"""
