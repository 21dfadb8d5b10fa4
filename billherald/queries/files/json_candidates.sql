-- Each object of the JSON exports that are complete arrays of objects.
SELECT file_name, starts_with(file_name, 'credits_') AS is_credit, unnest(entries) AS c
FROM (
    SELECT file_name, json_extract(if(json_valid(raw_text), raw_text, '[]'), '$[*]') AS entries
    FROM candidate_exports
    WHERE ends_with(file_name, '.json')
)
WHERE len([e FOR e IN entries IF json_type(e) <> 'OBJECT']) = 0
