SELECT min(order_approved_at) AS first_approval, max(order_approved_at) AS last_approval FROM shop_orders
