-- Base nightly rate from the number of dollar signs.
SELECT hotel_id, CAST(coalesce(length(regexp_replace(price_category, '[^$]', '', 'g')), 0) AS INTEGER) AS dollar_signs,
       CAST(100 * coalesce(length(regexp_replace(price_category, '[^$]', '', 'g')), 0) AS INTEGER) AS base_nightly_rate
FROM hotels
