"""Replay a mixed request log against shared tables, applying all trigger rules.

Requests interact through three kinds of state, each resolved in parallel across keys:
order status (``orders``), order payments (``payments``), and stock and coupons (``stock``).
Requests that identify an order by its placement request are resolved in ``references``.
"""
