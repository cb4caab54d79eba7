-- Route each question: retrieval when the lower-cased text contains a routing keyword.
SELECT question_id,
       CASE WHEN regexp_matches(lower(coalesce(question, '')),
                 'who|when|which|show|list|customer|order|message|chat|complain|comment|email|review')
            THEN 'retrieval' ELSE 'generated_query' END AS route
FROM questions
