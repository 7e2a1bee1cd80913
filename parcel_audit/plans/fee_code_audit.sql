-- Billed, authorized and unauthorized fee dollars per staged fee code, in plain SQL (DuckDB dialect).
WITH scans AS (
    SELECT upper(replace(tracking_id, ' ', '')) AS tracking_id,
        upper(trim(dest_address_type)) AS dest_address_type,
        coalesce(dest_address_cass_validated, false) AS cass
    FROM wms_package_scans WHERE tracking_id IS NOT NULL
),
fees AS (
    SELECT upper(replace(tracking_id, ' ', '')) AS tracking_id,
        upper(trim(accessorial_code)) AS accessorial_code, accessorial_amount AS amount
    FROM accessorial_charges WHERE tracking_id IS NOT NULL
),
ruled AS (
    SELECT fees.*, t.contract_amount_usd, t.authorization_rule,
        coalesce(CASE t.authorization_rule
            WHEN 'ALWAYS' THEN true
            WHEN 'DEST_ADDRESS_TYPE_RESIDENTIAL' THEN s.dest_address_type = 'RESIDENTIAL'
            WHEN 'DEST_ADDRESS_NOT_CASS_VALIDATED' THEN NOT s.cass
        END, false) AS ok
    FROM fees
    LEFT JOIN accessorial_tariff t ON fees.accessorial_code = t.accessorial_code
    LEFT JOIN scans s ON fees.tracking_id = s.tracking_id
)
SELECT accessorial_code,
    bool_or(authorization_rule IS NOT NULL) AS in_tariff,
    count(*) AS fee_lines,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS billed_usd,
    coalesce(sum(CASE WHEN ok THEN amount END), 0)::DECIMAL(22, 2) AS authorized_usd,
    (coalesce(sum(amount), 0) - coalesce(sum(CASE WHEN ok THEN amount END), 0))::DECIMAL(22, 2) AS unauthorized_usd,
    count(*) FILTER (WHERE amount IS NOT NULL AND contract_amount_usd IS NOT NULL AND amount <> contract_amount_usd)
        AS off_tariff_lines
FROM ruled
GROUP BY accessorial_code
