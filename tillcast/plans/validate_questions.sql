-- Length in characters of each planning question and whether it is 3 to 800.
SELECT question_id, CAST(length(question) AS INTEGER) AS n_chars,
       coalesce(length(question) BETWEEN 3 AND 800, false) AS is_valid
FROM questions
