"""Generate a small random export with low-cardinality columns, so nulls, ties and conflicts are frequent.

All names, emails and codes are synthetic test data.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from stallbook.defaults import AS_OF
from stallbook.sources.schemas import ACTION_COLUMNS, EXPORT_SCHEMAS

USERS = 14
PRODUCTS = 12
ORDERS = 150
LINES = 400
PAYMENTS = 220

STATUSES = [
    "pending",
    "confirmed",
    "shipped",
    "shipped",
    "delivered",
    "delivered",
    "cancelled",
    "Shipped",
    "",
    None,
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.25", "10.00", "10.00", "10.01", "33.33", "700.75", "-5.25")
] + [None]
NAMES = ["Lamp", "Lamp", " Bob's  Élan ", "Größe M", "Чайник", None]
ACTIONS = [
    *ACTION_COLUMNS,
    "place_order",
    "place_order",
    "update_inventory",
    "update_inventory",
]


class _RandomValueGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def key(self, max_id: int) -> int:
        """Return a skewed id: the hot key 1 about a third of the time, and occasionally an id above ``max_id``."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 2)

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def past(self):
        hours = self.one(
            0,
            1,
            23,
            24,
            25,
            7 * 24,
            8 * 24,
            self.randint(0, 200) * 24,
            self.randint(-400, 900) * 24,
        )
        return AS_OF - timedelta(hours=hours)


def generate_messy_tables(
    seed: int, requests: int = 700, new_orders_named: bool = False
) -> dict[str, list[dict]]:
    """Generate the export tables. With ``new_orders_named``, some requests reference orders created by the same log."""
    rng = _RandomValueGenerator(seed)
    tables = _generate_catalog_tables(rng) | _generate_sales_tables(rng)
    request_log = _generate_request_log(
        rng, requests, tables["order_items"], new_orders_named
    )
    return tables | {
        "request_log": request_log,
        "followup_log": _generate_followup_log(rng, requests, request_log),
    }


def _generate_rows_with_ids(num_rows: int, make_row) -> list[dict]:
    return [{"id": row_id} | make_row() for row_id in range(1, num_rows + 1)]


def _generate_catalog_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    chain = [
        (f"d{level}", f"d{level - 1}" if level else "a", "Long name " * 3)
        for level in range(40)
    ]
    tree = [
        ("a", None, "A"),
        ("b", "a", "B"),
        ("c", "a", "B"),
        ("e", "b", None),
        ("f", "e", "F"),
        ("g", None, ""),
    ]
    unrooted = [
        ("x", "y", "X"),
        ("y", "x", "Y"),
        ("z", "x", "Z"),
        ("s", "s", "S"),
        ("o", "gone", "O"),
    ]
    category_ids = ["a", "a", "b", "c", "f", "x", "d7", "d39", "A", None]
    return {
        "users": _generate_rows_with_ids(
            USERS,
            lambda: {
                "email": rng.one(
                    "a@example.com", "b@example.com", "A@EXAMPLE.COM", None
                ),
                "role": rng.one("customer", "customer", "seller", None),
                "created_at": rng.maybe(rng.past()),
                "loyalty_points": rng.one(0, 5, None),
                "business_name": rng.one("North", "North", "North ", "South", None),
            },
        ),
        "categories": [
            {"id": id_, "parent_id": parent, "name": name}
            for id_, parent, name in tree + chain + unrooted
        ],
        "products": _generate_rows_with_ids(
            PRODUCTS,
            lambda: {
                "seller_id": rng.maybe(rng.key(USERS)),
                "brand_name": rng.one("Acme", "Zed", None),
                "name": rng.choice(NAMES),
                "base_price": rng.maybe(rng.choice(AMOUNTS[:-1])),
                "category_ids": rng.maybe(
                    rng.choices(category_ids, k=rng.randint(0, 4))
                ),
            },
        ),
        "inventory": [
            {
                "product_id": product_id,
                "warehouse_id": warehouse_id,
                "warehouse_name": rng.one("East", "West"),
                "quantity_available": rng.maybe(rng.one(-3, 0, 4, 12, 30, 60)),
                "reorder_threshold": rng.maybe(rng.randint(0, 10)),
            }
            for product_id in [*range(1, PRODUCTS - 1), PRODUCTS + 1]
            for warehouse_id in (1, 2, 3)
            if product_id == 1 or rng.random() < 0.8
        ],
        "coupons": [
            {
                "id": coupon_id,
                "code": code,
                "type": rng.one("flat", "percentage", "percentage", None),
                "discount_value": rng.maybe(rng.one(5, "12.50", 50, 150)),
                "max_uses": rng.maybe(rng.randint(2, 7)),
                "used_count": rng.maybe(rng.randint(0, 2)),
                "min_order_value": rng.one(0, 10, None, None),
                "expires_at": rng.maybe(AS_OF + timedelta(hours=rng.one(1, 99, 99))),
            }
            for coupon_id, code in enumerate(
                ["ONE", "one", "TWO", "ÉTÉ", "ЛЕТО", "SIX", None], 1
            )
        ],
    }


def _generate_sales_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_nullable_array(make_element):
        return rng.maybe([rng.maybe(make_element()) for _ in range(rng.randint(0, 3))])

    return {
        "orders": _generate_rows_with_ids(
            ORDERS,
            lambda: {
                "customer_id": rng.key(USERS),
                "status": rng.choice(STATUSES),
                "total_amount": rng.choice(AMOUNTS),
                "created_at": rng.past(),
                "delivered_at": rng.one(rng.past(), None),
                "coupon_id": rng.one(1, 3, 99, None, None),
            },
        ),
        "order_items": _generate_rows_with_ids(
            LINES,
            lambda: {
                "order_id": rng.key(ORDERS),
                "product_id": rng.key(PRODUCTS),
                "seller_id": rng.maybe(rng.key(USERS)),
                "quantity": rng.maybe(rng.one(1, 1, 1, 2, 0, -1)),
                "unit_price": rng.choice(AMOUNTS),
            },
        ),
        "payments": _generate_rows_with_ids(
            PAYMENTS,
            lambda: {
                "order_id": rng.key(ORDERS),
                "method": rng.one("card", None),
                "status": rng.one(
                    "success", "success", "success", "failed", "refunded", None
                ),
                "attempts": generate_nullable_array(
                    lambda: {
                        "attempt_number": rng.one(1, 2, None),
                        "response_code": rng.one("X", None),
                    }
                ),
            },
        ),
        "feedback": _generate_rows_with_ids(
            120,
            lambda: {
                "kind": rng.one("rating", "rating", "review", "Rating"),
                "product_id": rng.key(PRODUCTS),
                "customer_id": rng.maybe(rng.key(USERS)),
                "created_at": rng.maybe(rng.past()),
                "stars": rng.one(1, 2, 4, 5, None),
            },
        ),
        "returns": _generate_rows_with_ids(
            40,
            lambda: {
                "order_id": rng.randint(1, ORDERS + 2),
                "order_item_id": rng.maybe(rng.key(LINES)),
                "customer_id": rng.maybe(rng.key(USERS)),
                "refunds": generate_nullable_array(
                    lambda: {
                        "amount": rng.choice(AMOUNTS),
                        "method": rng.one("bank", None),
                    }
                ),
            },
        ),
        "cart_items": _generate_rows_with_ids(
            120,
            lambda: {
                "cart_id": rng.key(8),
                "user_id": rng.maybe(rng.key(USERS)),
                "cart_created_at": rng.maybe(rng.past()),
                "product_id": rng.key(PRODUCTS),
                "quantity": rng.maybe(rng.randint(1, 3)),
                "added_at": rng.maybe(rng.past()),
            },
        ),
    }


def _generate_request_log(
    rng: _RandomValueGenerator,
    size: int,
    order_items: list[dict],
    new_orders_named: bool,
) -> list[dict]:
    requests = []
    for seq in sorted(rng.sample(range(10**6), size)):
        item = rng.choice(order_items)
        ids = {
            "order_id": rng.one(item["order_id"], item["order_id"], rng.randint(1, 10)),
            "order_item_id": item["id"],
            "payment_id": rng.randint(0, PAYMENTS),
        }
        if ids["order_id"] > ORDERS:
            ids["order_id"] = -1
        if new_orders_named and rng.random() < 0.15:
            offset = rng.randint(1, 12)
            ids = {
                "order_id": ORDERS + offset,
                "order_item_id": LINES + offset,
                "payment_id": PAYMENTS + offset,
            }
        values = ids | {
            "customer_id": rng.key(USERS),
            "address_id": 7,
            "return_id": rng.key(40),
            "product_id": rng.key(PRODUCTS),
            "warehouse_id": rng.one(1, 1, 2, 3),
            "quantity": rng.one(1, 1, 2, 3, 4, 7, 12, 25, 0, -1),
            "threshold": rng.randint(0, 10),
            "amount": rng.choice(AMOUNTS),
            "coupon_code": rng.one(
                None, None, None, "One", "TWO", "two", "été", "лето", "SIX", "TWO ", ""
            ),
            "method": "card",
            "movement": rng.one(
                "stock_out", "stock_out", "damaged", "stock_in", "STOCK_OUT"
            ),
            "note": "moved",
            "reason_code": "broken",
            "item_condition": "worn",
            "old_status": rng.choice(STATUSES),
            "new_status": rng.one("shipped", "shipped", "cancelled", "pending"),
        }
        action = rng.choice(ACTIONS)
        header = {
            "seq": seq,
            "action": action,
            "requested_at": AS_OF + timedelta(hours=rng.one(0, 0, 1, 2, 24, 200)),
        }
        requests.append(
            header
            | {column: rng.maybe(values[column]) for column in ACTION_COLUMNS[action]}
        )
    requests.append({"seq": -5, "action": "reboot", "requested_at": AS_OF})
    requests += rng.choices(requests, k=size // 10)
    rng.shuffle(requests)
    return requests


def _generate_followup_log(
    rng: _RandomValueGenerator, size: int, request_log: list[dict]
) -> list[dict]:
    """Generate follow-ups based on the request log, mostly referencing a recent ``place_order`` request.

    A few ``place_order`` follow-ups reuse a ``seq`` from the request log.
    """
    order_seqs = sorted(
        {
            request["seq"]
            for request in request_log
            if request["action"] == "place_order"
        }
    )
    order_requests = [
        request for request in request_log if request["action"] == "place_order"
    ]
    reused_seqs = rng.sample(order_seqs, 8)
    requests = []
    for seq in sorted([*reused_seqs, *rng.sample(range(10**6, 2 * 10**6), size)]):
        template = rng.choice(
            order_requests if seq in reused_seqs or rng.random() < 0.15 else request_log
        )
        placed_seq = rng.one(
            *rng.choices(order_seqs[-12:], k=5),
            rng.choice(order_seqs),
            rng.choice(reused_seqs),
            seq,
            seq + 1,
            None,
        )
        request = {
            column: template.get(column) for column in EXPORT_SCHEMAS["followup_log"]
        } | {"seq": seq, "placed_seq": placed_seq}
        if template["action"] == "place_order":
            order_seqs.append(seq)
            request |= {
                "quantity": rng.one(1, 2, 9, 30),
                "coupon_code": rng.one(None, None, template["coupon_code"]),
            }
        requests.append(request)
    requests += rng.choices(requests, k=size // 10)
    rng.shuffle(requests)
    return requests
