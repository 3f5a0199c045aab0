SELECT path, uploaded_at, starts_with(path, 'batch_uploads/orders/') AND ends_with(path, '.csv') AS routed FROM order_files
