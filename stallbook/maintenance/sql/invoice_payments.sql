select payments.id as payment_id, order_id, format('INV-{}-{}', order_id, payment_id) as invoice_number,
       round(total_amount * 0.18, 2)::decimal(10, 2) as tax_amount, total_amount
from payments join shop_orders on shop_orders.id = order_id
where payments.status = 'success'
