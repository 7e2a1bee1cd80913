-- NULL counts of the columns the raw feeds declare never NULL, in plain SQL (DuckDB dialect).
SELECT 'wms_package_scans' AS relation, 'package_id' AS column_name, count(*) FILTER (WHERE package_id IS NULL) AS null_rows FROM wms_package_scans
UNION ALL
SELECT 'wms_package_scans' AS relation, 'tracking_id' AS column_name, count(*) FILTER (WHERE tracking_id IS NULL) AS null_rows FROM wms_package_scans
UNION ALL
SELECT 'wms_package_scans' AS relation, 'actual_scale_weight' AS column_name, count(*) FILTER (WHERE actual_scale_weight IS NULL) AS null_rows FROM wms_package_scans
UNION ALL
SELECT 'edi_invoices' AS relation, 'edi_record_id' AS column_name, count(*) FILTER (WHERE edi_record_id IS NULL) AS null_rows FROM edi_invoices
UNION ALL
SELECT 'edi_invoices' AS relation, 'tracking_id' AS column_name, count(*) FILTER (WHERE tracking_id IS NULL) AS null_rows FROM edi_invoices
UNION ALL
SELECT 'edi_invoices' AS relation, 'carrier_invoice_id' AS column_name, count(*) FILTER (WHERE carrier_invoice_id IS NULL) AS null_rows FROM edi_invoices
UNION ALL
SELECT 'edi_invoices' AS relation, 'invoice_date' AS column_name, count(*) FILTER (WHERE invoice_date IS NULL) AS null_rows FROM edi_invoices
UNION ALL
SELECT 'portal_invoices' AS relation, 'portal_record_id' AS column_name, count(*) FILTER (WHERE portal_record_id IS NULL) AS null_rows FROM portal_invoices
UNION ALL
SELECT 'portal_invoices' AS relation, 'tracking_id' AS column_name, count(*) FILTER (WHERE tracking_id IS NULL) AS null_rows FROM portal_invoices
UNION ALL
SELECT 'portal_invoices' AS relation, 'invoice_number' AS column_name, count(*) FILTER (WHERE invoice_number IS NULL) AS null_rows FROM portal_invoices
UNION ALL
SELECT 'accessorial_charges' AS relation, 'accessorial_charge_id' AS column_name, count(*) FILTER (WHERE accessorial_charge_id IS NULL) AS null_rows FROM accessorial_charges
UNION ALL
SELECT 'accessorial_charges' AS relation, 'tracking_id' AS column_name, count(*) FILTER (WHERE tracking_id IS NULL) AS null_rows FROM accessorial_charges
UNION ALL
SELECT 'accessorial_charges' AS relation, 'invoice_number' AS column_name, count(*) FILTER (WHERE invoice_number IS NULL) AS null_rows FROM accessorial_charges
UNION ALL
SELECT 'accessorial_charges' AS relation, 'accessorial_code' AS column_name, count(*) FILTER (WHERE accessorial_code IS NULL) AS null_rows FROM accessorial_charges
UNION ALL
SELECT 'accessorial_charges' AS relation, 'accessorial_amount' AS column_name, count(*) FILTER (WHERE accessorial_amount IS NULL) AS null_rows FROM accessorial_charges
