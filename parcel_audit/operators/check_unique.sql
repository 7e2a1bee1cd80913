-- Values of declared unique raw columns that occur more than once, in plain SQL (DuckDB dialect).
SELECT 'wms_package_scans' AS relation, 'package_id' AS column_name, package_id::VARCHAR AS value, count(*) AS occurrences
FROM wms_package_scans WHERE package_id IS NOT NULL GROUP BY package_id HAVING count(*) > 1
UNION ALL
SELECT 'wms_package_scans' AS relation, 'tracking_id' AS column_name, tracking_id::VARCHAR AS value, count(*) AS occurrences
FROM wms_package_scans WHERE tracking_id IS NOT NULL GROUP BY tracking_id HAVING count(*) > 1
UNION ALL
SELECT 'edi_invoices' AS relation, 'edi_record_id' AS column_name, edi_record_id::VARCHAR AS value, count(*) AS occurrences
FROM edi_invoices WHERE edi_record_id IS NOT NULL GROUP BY edi_record_id HAVING count(*) > 1
UNION ALL
SELECT 'portal_invoices' AS relation, 'portal_record_id' AS column_name, portal_record_id::VARCHAR AS value, count(*) AS occurrences
FROM portal_invoices WHERE portal_record_id IS NOT NULL GROUP BY portal_record_id HAVING count(*) > 1
UNION ALL
SELECT 'accessorial_charges' AS relation, 'accessorial_charge_id' AS column_name, accessorial_charge_id::VARCHAR AS value, count(*) AS occurrences
FROM accessorial_charges WHERE accessorial_charge_id IS NOT NULL GROUP BY accessorial_charge_id HAVING count(*) > 1
