-- Members passing not-null and length checks; the smallest member_id keeps a shared member number.
WITH ok AS (
    SELECT * FROM member_accounts
    WHERE member_number IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND membership_date IS NOT NULL
      AND COALESCE(length(member_number) <= 20, true) AND COALESCE(length(first_name) <= 50, true)
      AND COALESCE(length(last_name) <= 50, true) AND COALESCE(length(email) <= 100, true)
      AND COALESCE(length(phone_number) <= 20, true) AND COALESCE(length(address) <= 200, true)
      AND COALESCE(length(city) <= 50, true) AND COALESCE(length(state) <= 2, true)
      AND COALESCE(length(zip_code) <= 10, true) AND COALESCE(length(status) <= 20, true)
)
SELECT * FROM ok WHERE member_id = (SELECT MIN(member_id) FROM ok o WHERE o.member_number = ok.member_number)
