-- Invoice lines whose normalized tracking id matches no staged scan, in plain SQL (DuckDB dialect).
WITH lines AS (
    SELECT trim(edi_record_id) AS invoice_line_id, upper(replace(tracking_id, ' ', '')) AS tracking_id,
        upper(trim(carrier_invoice_id)) AS invoice_number, 'UPS_EDI' AS source_channel,
        invoice_date, total_billed_amount AS billed_total_usd
    FROM edi_invoices WHERE tracking_id IS NOT NULL
    UNION ALL
    SELECT 'PORTAL-' || portal_record_id::VARCHAR, upper(replace(tracking_id, ' ', '')),
        upper(trim(invoice_number)), 'PORTAL_PDF_AI', invoice_date, grand_total
    FROM portal_invoices WHERE tracking_id IS NOT NULL
)
SELECT * FROM lines
WHERE tracking_id NOT IN (
    SELECT upper(replace(tracking_id, ' ', '')) FROM wms_package_scans WHERE tracking_id IS NOT NULL
)
