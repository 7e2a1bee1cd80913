-- Every raw row with a tracking id on the four feeds, with the key's spaces removed
-- and letters upper-cased, in plain SQL (DuckDB dialect).
SELECT 'wms_package_scans' AS feed, package_id AS record_id, tracking_id AS raw_tracking_id,
    upper(replace(tracking_id, ' ', '')) AS tracking_id
FROM wms_package_scans WHERE tracking_id IS NOT NULL
UNION ALL
SELECT 'edi_invoices', edi_record_id, tracking_id, upper(replace(tracking_id, ' ', ''))
FROM edi_invoices WHERE tracking_id IS NOT NULL
UNION ALL
SELECT 'portal_invoices', portal_record_id::VARCHAR, tracking_id, upper(replace(tracking_id, ' ', ''))
FROM portal_invoices WHERE tracking_id IS NOT NULL
UNION ALL
SELECT 'accessorial_charges', accessorial_charge_id, tracking_id, upper(replace(tracking_id, ' ', ''))
FROM accessorial_charges WHERE tracking_id IS NOT NULL
