with terms as (
    select distinct on (lower(code)) * from coupons order by id
), quotes as (
    select distinct seq,
           case
               when id is null then 'Coupon does not exist'
               when expires_at < requested_at then 'Coupon has expired'
               when used_count >= max_uses then 'Coupon maximum uses reached'
               when amount < min_order_value then 'Minimum order value is Rs ' || min_order_value
           end as refusal,
           if(type = 'flat', discount_value, round(amount::decimal(24, 2) * discount_value * 0.01, 2))
               ::decimal(18, 2) as offer
    from request_log left join terms on lower(code) = lower(coupon_code)
    where action = 'apply_coupon'
)
select seq, if(refusal is null, offer, 0)::decimal(18, 2) as discount,
       coalesce(refusal, 'Coupon applied successfully — discount Rs ' || offer) as message
from quotes
