"""In-memory reference implementation of the request jobs that processes requests sequentially."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from stallbook.session import run_concurrently
from tests.support.frames import assert_same_rows

# Columns of each table to compare with the output of the Spark jobs.
COMPARED_COLUMNS = {
    "orders": "id customer_id shipping_address_id status total_amount created_at delivered_at coupon_id",
    "order_items": "id order_id product_id seller_id quantity unit_price",
    "payments": "id order_id method status",
    "inventory": "product_id warehouse_id warehouse_name quantity_available reorder_threshold",
    "products": "id seller_id base_price",
    "coupons": "id code type discount_value max_uses used_count min_order_value expires_at",
    "returns": "id order_id order_item_id customer_id reason_code item_condition return_window_valid",
    "refunds": "return_id payment_id amount method",
    "coupon_usage": "coupon_id customer_id order_id",
    "invoices": "payment_id order_id invoice_number tax_amount total_amount",
    "stock_movements": "product_id warehouse_id movement_type quantity note",
    "inventory_alerts": "seq product_id warehouse_id current_qty threshold alerted_at",
    "request_outcomes": "seq action accepted reason",
    "followup_outcomes": "seq action accepted reason",
}
NO_IDS = (None, None, None)


class RequestRejected(Exception):
    pass


def reject_if(condition, reason: str) -> None:
    if condition:
        raise RequestRejected(reason)


def is_less_than(left, right) -> bool:
    return left is not None and right is not None and left < right


def at_least(left, right) -> bool:
    return left is not None and right is not None and left >= right


def percent(amount, rate):
    return (
        None
        if amount is None
        else (amount * rate / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


class SerialShop:
    """Sequential reference model of the shop.

    ``follow_on`` enables the stock and invoice rules triggered by row changes. ``alerts`` enables low-stock alerts.
    """

    def __init__(
        self,
        tables: dict[str, list[dict]],
        follow_on: bool = False,
        alerts: bool = False,
    ):
        self.follow_on, self.alerts = follow_on, alerts
        self.requests = {row["seq"]: row for row in tables["request_log"]}
        self.followups = {row["seq"]: row for row in tables.get("followup_log", [])}
        self.placed, self.receipts, self.units = {}, [], 0
        self.rows = defaultdict(list)
        self.index = defaultdict(list)
        self.last_id = defaultdict(int)
        for table, columns in COMPARED_COLUMNS.items():
            for row in tables.get(table, []):
                self.insert(table, *(row[column] for column in columns.split()))

    def run(self, *actions: str) -> "SerialShop":
        """Process requests in ``seq`` order, optionally filtered to the given actions."""
        for _, request in sorted(self.requests.items()):
            if not actions or request["action"] in actions:
                self.handle("request", request)
        return self

    def follow_up(self) -> "SerialShop":
        """Process follow-ups in ``seq`` order, resolving each ``placed_seq`` to its order, item and payment ids."""
        for _, request in sorted(self.followups.items()):
            ids = self.placed.get(request["placed_seq"], NO_IDS)
            id_fields = dict(zip(("order_id", "order_item_id", "payment_id"), ids))
            self.handle("followup", defaultdict(type(None), request | id_fields), ids)
        return self

    def handle(self, log_name: str, request: dict, ids: tuple = NO_IDS) -> None:
        self.seq, self.now, self.new_id, self.amount = (
            request["seq"],
            request["requested_at"],
            None,
            None,
        )
        action = request["action"]
        reason = None
        counts_before = self.tallies()
        try:
            reject_if(not hasattr(self, action), "Invalid request")
            ids = getattr(self, action)(request) or ids
        except RequestRejected as exc:
            reason = str(exc)
        self.insert(f"{log_name}_outcomes", self.seq, action, reason is None, reason)
        statuses = (
            row and row.status
            for row in (self.get("orders", ids[0]), self.get("payments", ids[2]))
        )
        effects = (
            self.new_id,
            self.amount,
            *(after - before for after, before in zip(self.tallies(), counts_before)),
        )
        self.receipts.append(
            (
                f"{log_name}_log",
                self.seq,
                reason is None,
                reason,
                *ids,
                *statuses,
                *effects,
            )
        )

    def tallies(self) -> tuple:
        return self.units, *(
            len(self.rows[table])
            for table in ("stock_movements", "invoices", "inventory_alerts")
        )

    def assert_equals(self, shop) -> None:
        """Assert that every reference table matches the corresponding table produced by the Spark jobs."""
        collectors = [
            shop[table].select(*columns.split()).collect
            for table, columns in COMPARED_COLUMNS.items()
        ]
        for table, actual in zip(
            COMPARED_COLUMNS, run_concurrently(shop.spark, collectors)
        ):
            assert_same_rows(
                actual, (vars(row).values() for row in self.rows[table]), table
            )

    def insert(self, table: str, *values) -> SimpleNamespace:
        row = SimpleNamespace(
            **dict(zip(COMPARED_COLUMNS[table].split(), values, strict=True))
        )
        self.rows[table].append(row)
        for column in vars(row).keys() & {"id", "order_id", "product_id"}:
            self.index[table, column, getattr(row, column)].append(row)
        self.last_id[table] = max(self.last_id[table], getattr(row, "id", 0))
        return row

    def add(self, table: str, *values) -> SimpleNamespace:
        return self.insert(table, self.last_id[table] + 1, *values)

    def get(self, table: str, row_id):
        return next(iter(self.index[table, "id", row_id]), None)

    def of_order(self, table: str, order) -> list:
        return sorted(self.index[table, "order_id", order.id], key=lambda row: row.id)

    def shelves(self, product_id) -> list:
        return sorted(
            self.index["inventory", "product_id", product_id],
            key=lambda row: row.warehouse_id,
        )

    def shelf(self, request):
        return next(
            (
                s
                for s in self.shelves(request["product_id"])
                if s.warehouse_id == request["warehouse_id"]
            ),
            None,
        )

    def coupon(self, code):
        matches = [
            c
            for c in self.rows["coupons"]
            if None not in (c.code, code) and c.code.lower() == code.lower()
        ]
        return min(matches, key=lambda coupon: coupon.id, default=None)

    def paid(self, order):
        return next(
            (
                payment
                for payment in self.of_order("payments", order)
                if payment.status == "success"
            ),
            None,
        )

    def set_stock(self, stock_row, quantity, threshold) -> None:
        if (
            self.alerts
            and is_less_than(quantity, threshold)
            and at_least(stock_row.quantity_available, stock_row.reorder_threshold)
        ):
            stock_key = (stock_row.product_id, stock_row.warehouse_id)
            self.insert(
                "inventory_alerts", self.seq, *stock_key, quantity, threshold, self.now
            )
        self.units += (quantity or 0) - (stock_row.quantity_available or 0)
        stock_row.quantity_available, stock_row.reorder_threshold = quantity, threshold

    def move(self, stock_rows: list, delta) -> None:
        for stock_row in stock_rows:
            if stock_row.quantity_available is not None:
                self.set_stock(
                    stock_row,
                    stock_row.quantity_available + (delta or 0),
                    stock_row.reorder_threshold,
                )

    def note(self, item, stock_rows: list, movement_type: str, note: str) -> None:
        for stock_row in stock_rows:
            self.insert(
                "stock_movements",
                item.product_id,
                stock_row and stock_row.warehouse_id,
                movement_type,
                item.quantity,
                note,
            )

    def invoice(self, order, payment, suffix: int) -> None:
        total = order.total_amount
        self.insert(
            "invoices",
            payment.id,
            order.id,
            f"INV-{order.id}-{suffix}",
            percent(total, 18),
            total,
        )

    def restore(self, order) -> None:
        first_item_by_product = {
            item.product_id: item
            for item in reversed(self.of_order("order_items", order))
        }
        for item in first_item_by_product.values():
            self.move(self.shelves(item.product_id), item.quantity)

    def set_status(self, order, status: str) -> None:
        if (
            self.follow_on
            and status == "cancelled"
            and order.status not in (None, "cancelled")
        ):
            self.restore(order)
            for item in self.of_order("order_items", order):
                note = f"Restored due to cancelled order id {order.id}"
                self.note(item, self.shelves(item.product_id), "stock_in", note)
        order.status = status

    def place_order(self, request) -> tuple:
        customer_id = request["customer_id"]
        quantity = request["quantity"]
        stock_row = self.shelf(request)
        product = self.get("products", request["product_id"])
        coupon = self.coupon(request["coupon_code"])
        reject_if(customer_id is None or not at_least(quantity, 1), "Invalid request")
        reject_if(
            not stock_row
            or not product
            or None in (stock_row.quantity_available, product.base_price),
            "Not found",
        )
        reject_if(stock_row.quantity_available < quantity, "Not enough stock available")
        total, discount = product.base_price * quantity, 0
        if request["coupon_code"] is not None:
            is_valid = (
                coupon
                and is_less_than(self.now, coupon.expires_at)
                and is_less_than(coupon.used_count, coupon.max_uses)
            )
            reject_if(not is_valid, "Coupon is invalid or expired")
            reject_if(
                is_less_than(total, coupon.min_order_value),
                "Order total is below coupon minimum value",
            )
            value = coupon.discount_value or 0
            discount = value if coupon.type == "flat" else percent(total, value)
        reject_if(
            max(abs(total), abs(discount), abs(total - discount)) >= 10**8, "Overflow"
        )
        total -= discount
        order = self.add(
            "orders",
            customer_id,
            request["address_id"],
            "confirmed",
            total,
            self.now,
            None,
            None,
        )
        item = self.add(
            "order_items",
            order.id,
            product.id,
            product.seller_id,
            quantity,
            product.base_price,
        )
        payment = self.add("payments", order.id, request["method"], "success")
        if self.follow_on:
            first_warehouse_stock = self.shelves(product.id)[:1]
            self.move(first_warehouse_stock, -quantity)
            self.note(
                item,
                first_warehouse_stock,
                "stock_out",
                f"Auto deducted for order item id {item.id}",
            )
            self.invoice(order, payment, payment.id)
        self.move([stock_row], -quantity)
        self.note(item, [stock_row], "stock_out", f"Order placed — order id {order.id}")
        if coupon:
            coupon.used_count += 1
            order.coupon_id = coupon.id
            self.insert("coupon_usage", coupon.id, customer_id, order.id)
        self.new_id, self.amount, self.placed[self.seq] = (
            order.id,
            total,
            (order.id, item.id, payment.id),
        )
        return self.placed[self.seq]

    def cancel_order(self, request) -> None:
        order = self.get("orders", request["order_id"])
        reject_if(not order, "Not found")
        reject_if(
            self.now - order.created_at >= timedelta(hours=25),
            "Cannot cancel — 24 hour window has passed",
        )
        reject_if(order.status == "cancelled", "Order is already cancelled")
        reject_if(order.status == "delivered", "Cannot cancel a delivered order")
        self.restore(order)
        for item in self.of_order("order_items", order):
            first_warehouse_stock = self.shelves(item.product_id)[:1] or [None]
            self.note(
                item,
                first_warehouse_stock,
                "stock_in",
                f"Order cancelled — order id {order.id}",
            )
        self.set_status(order, "cancelled")
        for payment in self.of_order("payments", order):
            payment.status = "refunded"

    def refund_payment(self, request) -> None:
        amount = request["amount"]
        payment = self.get("payments", request["payment_id"])
        order = payment and self.get("orders", payment.order_id)
        reject_if(not is_less_than(0, amount), "Invalid request")
        reject_if(not order, "Not found")
        reject_if(
            payment.status != "success", "Payment must be in success status to refund"
        )
        reject_if(
            is_less_than(order.total_amount, amount),
            "Refund amount cannot exceed original payment amount",
        )
        self.insert(
            "refunds", request["return_id"], payment.id, amount, request["method"]
        )
        payment.status, self.amount = "refunded", amount

    def update_inventory(self, request) -> None:
        quantity = request["quantity"]
        movement_type = request["movement"]
        stock_row = self.shelf(request)
        reject_if(not at_least(quantity, 1), "Invalid request")
        reject_if(not stock_row or stock_row.quantity_available is None, "Not found")
        is_outbound = movement_type in ("stock_out", "damaged")
        reject_if(
            is_outbound and stock_row.quantity_available < quantity,
            "Cannot reduce stock below zero",
        )
        self.move([stock_row], -quantity if is_outbound else quantity)
        self.insert(
            "stock_movements",
            stock_row.product_id,
            stock_row.warehouse_id,
            movement_type,
            quantity,
            request["note"],
        )

    def apply_coupon(self, request) -> None:
        coupon = self.coupon(request["coupon_code"])
        reject_if(not coupon, "Coupon does not exist")
        reject_if(is_less_than(coupon.expires_at, self.now), "Coupon has expired")
        reject_if(
            at_least(coupon.used_count, coupon.max_uses), "Coupon maximum uses reached"
        )
        min_order_value = coupon.min_order_value
        reject_if(
            is_less_than(request["amount"], min_order_value),
            f"Minimum order value is Rs {min_order_value}",
        )
        value = coupon.discount_value
        self.amount = (
            value
            if coupon.type == "flat" or value is None
            else percent(request["amount"], value)
        )

    def mark_order_delivered(self, request) -> None:
        order = self.get("orders", request["order_id"])
        reject_if(not order, "Not found")
        reject_if(
            order.status != "shipped",
            "Order must be in shipped status to mark as delivered",
        )
        order.status, order.delivered_at = "delivered", self.now
        if payment := self.paid(order):
            self.invoice(
                order,
                payment,
                (self.now - datetime(1970, 1, 1)) // timedelta(seconds=1),
            )

    def process_return(self, request) -> None:
        order = self.get("orders", request["order_id"])
        item = self.get("order_items", request["order_item_id"])
        reject_if(not order or not item or item.order_id != order.id, "Not found")
        window_expired = (
            order.delivered_at
            and (self.now.date() - order.delivered_at.date()).days > 7
        )
        reject_if(
            window_expired,
            "Return window has expired — must be within 7 days of delivery",
        )
        details = (
            request["customer_id"],
            request["reason_code"],
            request["item_condition"],
        )
        return_row = self.add("returns", order.id, item.id, *details, True)
        stock_rows = self.shelves(item.product_id)
        if self.follow_on:
            self.move(stock_rows, item.quantity)
            self.note(
                item,
                stock_rows[:1],
                "returned",
                f"Auto restored for return id {return_row.id}",
            )
        self.move(stock_rows, item.quantity)
        self.note(
            item, stock_rows[:1] or [None], "returned", f"Return id {return_row.id}"
        )
        payment, self.new_id, self.amount = (
            self.paid(order),
            return_row.id,
            order.total_amount,
        )
        self.insert(
            "refunds",
            return_row.id,
            payment and payment.id,
            order.total_amount,
            request["method"],
        )
        if payment:
            payment.status = "refunded"

    def status_change(self, request) -> None:
        order = self.get("orders", request["order_id"])
        reject_if(request["new_status"] is None, "Invalid request")
        reject_if(not order, "Not found")
        self.set_status(order, request["new_status"])

    def stock_count(self, request) -> None:
        stock_row = self.shelf(request)
        reject_if(not stock_row, "Not found")
        self.set_stock(stock_row, request["quantity"], request["threshold"])
