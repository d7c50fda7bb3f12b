-- Every manufacturer spelling with the maker name it folds into and its rows.
SELECT manufacturer_name,
       regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(translate(upper(manufacturer_name), 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'), '[^A-Z0-9]+', ' ', 'g')), '( (S A|SA|LTDA|LTD|INC|ME|EIRELI))+$', ''), '\bINST\b', 'INSTITUTO', 'g'), '\bLAB\b', 'LABORATORIO', 'g') AS maker,
       count(*) AS n
FROM dose_records
WHERE manufacturer_name IS NOT NULL
GROUP BY manufacturer_name
ORDER BY maker, n DESC, manufacturer_name
