WITH latest AS (
    SELECT id, date_trunc('week', make_timestamp(epoch_us(created_on)))::DATE AS week,
           upper(trim(status, ' ')) AS outcome, lower(trim(pay_method, ' ')) AS method
    FROM bronze_payins WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY created_on DESC, outcome DESC NULLS LAST, method DESC NULLS LAST) = 1
), tagged AS (
    SELECT DISTINCT id, tag
    FROM (SELECT id, unnest(tags) AS tag FROM bronze_payins) WHERE tag IS NOT NULL
)
SELECT week, method AS pay_method, tag, count(*) AS payins,
       count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       count(*) FILTER (outcome = 'FAILED') AS failed,
       succeeded / nullif(succeeded + failed, 0) AS success_rate
FROM latest LEFT JOIN tagged USING (id) GROUP BY 1, 2, 3
